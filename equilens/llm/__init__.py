"""Operations for preparing text to train language models on."""
