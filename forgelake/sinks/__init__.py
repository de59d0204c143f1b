"""Writers: raw-zone JSON lines, CSV splits and keyed tables."""
