"""Table operators: relational building blocks and the posting rules for requests."""
