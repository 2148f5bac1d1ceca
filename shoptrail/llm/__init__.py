"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package.
"""

from shoptrail.execution import register_pickle_by_value

register_pickle_by_value(__name__)
