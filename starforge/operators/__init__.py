"""Generic DataFrame operators. They are independent of business columns and assume any key may be skewed."""
