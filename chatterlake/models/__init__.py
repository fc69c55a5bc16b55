"""The silver and gold models: typed staging rows and the star schema built from them."""
