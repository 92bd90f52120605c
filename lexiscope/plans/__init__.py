"""Jobs: the operators wired to tables, one function per report or stored table."""
