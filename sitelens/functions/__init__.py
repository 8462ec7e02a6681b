"""Column builders: pure expressions evaluated inside whole-stage codegen."""
