"""Jobs over wagering tables, one function per job."""
