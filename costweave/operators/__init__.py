"""DataFrame-to-DataFrame transformations that keep monetary amounts as exact decimals."""
