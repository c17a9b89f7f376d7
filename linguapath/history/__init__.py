"""Jobs over versioned data: incremental loads, change detection and point-in-time state."""
