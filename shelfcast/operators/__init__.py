"""DataFrame-to-DataFrame operators.

Order lines may be heavily skewed, so every operator first reduces them with a map-side aggregation.
Windows and arrays are then computed only over groups bounded by the date range, such as a product's daily rows.
"""
