"""Jobs that analyse the words in video titles."""
