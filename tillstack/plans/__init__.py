"""Jobs that read raw tables from a location and compose the operators."""
