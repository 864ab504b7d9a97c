"""Text preprocessing for language model training: filtering, deduplication and tokenisation."""

import sys

from barloom.plans.shipping import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
