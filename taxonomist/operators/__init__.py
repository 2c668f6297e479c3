"""Generic DataFrame operators the taxonomy is expressed with."""
