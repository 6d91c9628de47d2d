SELECT * FROM ${labelled_trips}
