"""Report definitions, one package per subject area.

In each package, the topic modules are DataFrame transformations that keep money as exact decimals.
``queries`` runs them on a stored book and returns money as doubles. The ``.sql`` files are
reference implementations in plain DuckDB SQL, which the tests compare the Spark results against.
"""
