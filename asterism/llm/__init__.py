"""Operators that prepare text for training language models.

The rest of the library does not import this package. The operators share these conventions:

* Null text is treated as an empty string, and invalid UTF-8 bytes are treated as U+FFFD.
* Texts are processed in full, regardless of length.
* Null and duplicate ids are allowed. Every input row is evaluated, so duplicate input rows
  produce duplicate output rows.
* Operators that add columns overwrite columns of the same name and pass the others through.
* Empty input produces an empty result with the usual schema.
"""
