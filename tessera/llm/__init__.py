"""Operations of a training-data pipeline: filters, near copies, secrets, tokens, scores."""
