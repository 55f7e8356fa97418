"""DataFrame -> DataFrame operators of the journey, census and provider flows."""
