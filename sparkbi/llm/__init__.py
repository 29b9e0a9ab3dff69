"""Operators that prepare text corpora for language-model training. The rest of the library never imports them."""
