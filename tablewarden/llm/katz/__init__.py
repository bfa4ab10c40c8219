"""Text scoring with a Katz backoff language model trained on the corpus itself.

    P(w | h) = c*(h w) / c(h)            if h w was seen, with c* discounted by Good-Turing
             = alpha(h) P(w | h')        otherwise, where h' is h without its first word

The backoff weight alpha(h) is the probability mass reserved by discounting in h, divided by the
mass that h' assigns to words never seen after h. Both are stored as exact integers, so each
context's probabilities sum to one. The mass reserved from unigrams goes to the unknown word.
N-grams are never pruned, however rare.

Each order has an n-gram table and a context table, both sharded by context. A token is routed to
the shard of its longest context. If its n-gram is not found there, that context's backoff weight
is applied and the lookup continues at the next lower order.
"""

from tablewarden.llm.katz.model import KatzModel, Sharding
from tablewarden.llm.katz.scoring import fit_and_score, score_texts
from tablewarden.llm.katz.storage import context_rows, gram_rows, load_model, save_model

__all__ = [
    "KatzModel",
    "Sharding",
    "context_rows",
    "fit_and_score",
    "gram_rows",
    "load_model",
    "save_model",
    "score_texts",
]
