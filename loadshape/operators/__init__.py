"""DataFrame transformations. Operators write nothing except checkpoints and never read the system clock."""
