"""Jobs that compute approximate results using fixed-size sketches."""
