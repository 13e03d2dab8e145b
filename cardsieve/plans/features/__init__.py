"""Card and customer features, and training sets built from them."""
