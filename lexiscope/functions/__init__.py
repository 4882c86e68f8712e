"""Column expressions: the tokenizer, kept-token test, tone and emotion labels."""
