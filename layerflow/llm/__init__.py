"""Text corpus preprocessing for language model training.

Nothing else in layerflow imports this package. It requires the ``llm`` extra on every executor.
"""
