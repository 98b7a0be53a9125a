"""Jobs that write data: loads, merges, snapshots, exports and the warehouse build."""
