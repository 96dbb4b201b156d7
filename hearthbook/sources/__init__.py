"""Where the case tables come from: snapshot files or a relational database."""
