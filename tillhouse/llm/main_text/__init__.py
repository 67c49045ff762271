"""Extract the main text of a web page using a graphical model over its DOM tree."""
