"""The accident domain: features, weather, dimensions, fact load and reports."""
