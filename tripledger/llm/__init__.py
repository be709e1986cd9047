"""Operators that prepare a text corpus for training a language model.

Documents are rows with an integer ``doc_id`` and a ``text``; pages have a ``page_id``, a ``url``
and ``html``. These rules apply to every operator, in addition to those in its own docstring:

- Null text is treated as empty, and input text is never truncated.
- Invalid UTF-8 bytes never fail a job. They are replaced with U+FFFD wherever text is decoded.
- Extra columns never cause name collisions: reports ignore them and filters preserve them.
- Empty input produces an empty result with the usual schema.
- Ids should be unique, but null or duplicate ids are passed through like any other.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
