"""DataFrame transformations and analyses. None of them writes output."""
