"""DataFrame-to-DataFrame operators.  Each works unchanged on batch and streaming input
unless its docstring says otherwise."""
