"""DataFrame transformations that turn change records into target rows."""
