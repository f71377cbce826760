"""Machine learning alternatives to the fixed rules of the profit analysis."""
