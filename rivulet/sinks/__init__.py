"""Writers: whole-table replacement, partition refreshes, landing layouts and JDBC."""
