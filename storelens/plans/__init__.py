"""Query plan patterns that keep ordered and many-to-many operations distributed under key skew."""
