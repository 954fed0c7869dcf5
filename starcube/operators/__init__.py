"""Generic DataFrame operators, independent of the mobility model."""
