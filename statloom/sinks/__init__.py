"""Writers: dated snapshots, lossless text copies, guarded replaces and live-table appends."""
