"""DataFrame transformations, from joins and windows to exact quantiles and accuracy reports."""
