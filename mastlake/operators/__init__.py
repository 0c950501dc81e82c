"""General-purpose DataFrame operators that give exact results and balanced tasks under heavy key skew."""
