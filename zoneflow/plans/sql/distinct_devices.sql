SELECT DISTINCT climac FROM usable
