"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, or of web
pages with a ``page_id``, ``url`` and ``html``. They all follow the same contract:

- Null text is treated as an empty string, and text is never truncated.
- Null ids sort last. Ids need not be unique: each input row produces its own output row, and
  duplicate rows get identical results.
- An output column overwrites an input column of the same name. Other columns pass through.
- Empty input produces empty output.
- An input may be scanned more than once, so it must be deterministic.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
