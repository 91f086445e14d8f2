"""Table operators: ``DataFrame -> DataFrame`` functions over the flight feeds."""
