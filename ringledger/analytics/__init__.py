"""Analytics over stored calls: business reports and detailed agent, customer and traffic analyses."""
