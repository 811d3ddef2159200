"""The jobs: each reads its line tables, parses them with Column expressions
and returns a DataFrame that Catalyst plans as a whole."""
