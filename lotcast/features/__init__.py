"""Model features, grouped into families that can be added to a panel of any grain.

Unless a function documents lookahead, features depend only on the current and preceding rows.
"""
