"""Machine learning and statistical models of cards, customers and merchants."""
