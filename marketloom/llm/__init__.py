"""Operators that turn raw crawled text into language-model training data:
extraction, language identification, de-duplication, decontamination, quality
rules, tokenization, packing and sharding.

Every operator takes DataFrames and returns DataFrames. Nothing else in the
library imports this subpackage.
"""
