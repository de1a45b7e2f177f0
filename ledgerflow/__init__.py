"""ledgerflow: retail-banking message processing on Spark DataFrames.

Decodes a stream of JSON banking messages, routes them by type, decides
transfers, card payments (with fraud scoring) and loan repayments against
account state, cleans stock ticks, and derives ledgers, postings, closing
balances, freezes, alerts and dead letters -- in batch or as a stream.
"""

__all__ = ["config", "session"]
