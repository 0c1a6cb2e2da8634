"""Jobs: each reads the tables it needs from a data folder and returns (or writes) its result."""
