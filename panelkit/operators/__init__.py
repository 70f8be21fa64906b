"""Panel operators: plain ``DataFrame -> DataFrame`` functions."""
