"""DataFrame -> DataFrame operators, parameterised by column names, usable on any table."""
