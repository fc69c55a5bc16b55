"""Models trained with Spark ML: comment sentiment, expected likes, commenter segments and topics."""
