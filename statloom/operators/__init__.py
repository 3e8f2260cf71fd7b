"""Composable DataFrame operators: merges, gates, diffs, windows and reshapes."""
