"""Models of one series each, fitted with all of a series' rows in one task.

A series has at most one row per trading day, so its rows fit in a task whatever the input, and the
number of series alone grows with the data. The models themselves are functions of numpy arrays.
"""
