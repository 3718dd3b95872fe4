"""Labelled examples, train/test splits, class weights and feature encoding."""
