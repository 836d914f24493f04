"""Column expressions shared by the operators.

Everything here builds Catalyst expressions, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.
"""
