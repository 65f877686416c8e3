"""Column functions: tokenizers, hashers, set scores and MinHash signatures."""
