"""DataFrame transformations for cleaning and feature engineering, and the scalable primitives they build on."""
