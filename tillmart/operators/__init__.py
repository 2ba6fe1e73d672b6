"""DataFrame transformations, composable with ``DataFrame.transform``.

``raw`` is a DataFrame with the eight raw columns; ``clean`` is the result of
:func:`tillmart.operators.cleaning.clean_transactions`.
"""
