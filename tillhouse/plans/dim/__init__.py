"""Dimension layer: routing rules, rule-driven dimension tables, products, categories and regions."""
