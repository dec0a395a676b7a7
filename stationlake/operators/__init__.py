"""DataFrame transformations, grouped by subject area. Jobs that write data live in `plans`."""
