"""Read-only reports on transit times, flows, occupancy, device tracks and saved cases."""
