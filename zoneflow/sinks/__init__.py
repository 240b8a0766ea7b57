"""Output sinks: named tables with schema evolution, the case registry, and upsert tables."""
