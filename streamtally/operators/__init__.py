"""Analytics operators: DataFrame in, DataFrame out, batch or streaming alike where the
operation allows it."""
