"""Late-arriving fraud labels and the table versions they create."""
