"""Jobs that write to the warehouse: loading feeds, logging failures, upserting and publishing."""
