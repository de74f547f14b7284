"""DataFrame transformations. None of them reads input tables or writes job outputs."""
