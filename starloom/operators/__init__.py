"""DataFrame operators that are not specific to accidents."""
