"""Campaign attribution: conversion rules, customer journeys, credit allocation and incrementality."""
